"""Column expressions, join and partitioning helpers, and the columnar Avro codec."""
