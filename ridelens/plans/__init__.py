"""Jobs: functions of a Spark session and a data folder that read the ride tables,
compose the operators and return (or write) a result table."""

from ridelens.plans.reference_sql import reference_sql, reference_sql_names

__all__ = ["reference_sql", "reference_sql_names"]
