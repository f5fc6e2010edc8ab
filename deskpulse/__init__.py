"""deskpulse: contact-centre KPI analytics on Apache Spark.

Daily per-agent metrics arrive as landing CSV files or as a message stream.
They are validated into a star schema (``daily_facts`` plus dimensions), rolled
up per team and day (``team_daily``) with repeatable upserts, and analysed by
three models: per-team isolation-forest anomaly scoring, a random-forest agent
risk score and a seven-day least-squares KPI forecast.  Report datasets for the
dashboard pages and a run log complete the picture.

Layout:

- ``schemas``      declared Spark schemas and KPI lists
- ``functions``    reusable Column expressions (dates, exact decimals, names)
- ``sources``      table, landing-file and warehouse readers/writers
- ``operators``    DataFrame -> DataFrame building blocks
- ``plans``        end-to-end jobs and ready-made runs over a table folder
- ``streaming``    Structured Streaming ingestion of the metric stream
"""

__version__ = "0.1.0"
