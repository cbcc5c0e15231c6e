"""Column expressions shared by the jobs. Operands are column names or Spark SQL expressions."""
