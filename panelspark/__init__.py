"""panelspark: longitudinal panel analytics on Spark.

The library turns raw study exports (daily self-reports, wearable and glucose
sensor streams, intake surveys) into a participant-by-day panel, audits its
coverage and quality, derives per-participant baseline and rolling features,
splits by participant, and fits, evaluates and explains regression models, all
as Spark DataFrame jobs and MLlib estimators.

Sub-packages:

* ``sources``   - declared schemas, readers, writers and the shared work folder
* ``functions`` - column expressions: label encodings, seeded hashes, ratios
* ``operators`` - DataFrame -> DataFrame building blocks (dedupe, daily
  aggregates, windows, joins, audits, sampling, splits, evaluation, models)
* ``plans``     - end-to-end jobs over a folder of study tables
* ``streaming`` - incremental jobs: streamed daily glucose, late report merge
"""

__version__ = "0.1.0"
