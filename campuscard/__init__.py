"""campuscard: Spark jobs for campus card purchase analytics.

The package turns account, merchant and purchase tables (or the raw text
files they are exported as) into headcounts, revenue reports, cohort
spending, merchant rankings, quota samples, visit vectors and student
similarity.  Every operator is a function from DataFrames to DataFrames built
from Spark's own primitives, so callers compose them with
``DataFrame.transform`` and Catalyst plans the whole job.

Layout:

* ``sources``   -- readers for the typed tables, raw text lines and export
  folders, line validation and quarantine, fixed-offset parsing, and the
  report / partitioned-table writers.
* ``functions`` -- column expressions shared by the operators (cohort labels,
  hour of day, Java-compatible trimming and splitting).
* ``operators`` -- the analytics themselves.
* ``plans``     -- end-to-end jobs that read a folder of tables, run the
  operators and write their outputs.
* ``streaming`` -- Structured Streaming and incremental variants.

``python -m campuscard --list`` lists the jobs; ``python -m campuscard JOB
FOLDER`` runs one.
"""

__version__ = "0.1.0"
