"""pitchlog: football match-event and scheduler-log analytics on Spark.

Every operator is a function from DataFrame to DataFrame built from Spark's
own column expressions, so Catalyst plans, prunes and pushes down the work.
"""
