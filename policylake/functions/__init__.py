"""Column expressions that use only Spark SQL built-ins, avoiding Python UDF overhead."""
