"""tidewell: campaign-response analytics and bulk file ingestion on Spark.

Two families of jobs live here:

* Campaign jobs turn an SMS send log, daily user profile snapshots and
  daily activity records into labelled datasets: rolling date-range send
  and click counts per handset, the profile as of two days before each
  send, same-day or within-N-days activity labels, and a repeatable
  shuffle key; a date-partitioned response table kept current by
  reruns and late-send backfills; daily and per-segment response
  reports; and response models trained on the labels.
* File jobs inventory directory trees, load files as exact bytes or as
  text, replay a file-server request log, and append posted messages or
  newly arriving files to tables with Structured Streaming.

Every job is a plain function that takes and returns DataFrames, so
Catalyst sees the whole plan; ``python -m tidewell`` runs one job from a
shell.
"""

__version__ = "0.1.0"
