"""Column expressions built from native Spark SQL functions, so they run entirely in the JVM."""
