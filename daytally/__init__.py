"""daytally: cleaning, warehousing and exploring daily counts reported by place,
as Spark DataFrame jobs."""
