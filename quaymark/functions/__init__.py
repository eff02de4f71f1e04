"""Column expressions shared by the plans. Arguments are column names or Spark SQL expressions; all run in the JVM."""
