"""quarry: data jobs on Spark DataFrames.

Every job takes a SparkSession and the folder that holds its input tables and
returns a DataFrame; planning is left to Catalyst. Subpackages:

* ``sources``   - table, line, CSV and text-folder readers
* ``sinks``     - text/CSV/table writers with explicit overwrite rules
* ``functions`` - Column -> Column helpers (tokenising, field cutting, parsing)
* ``operators`` - reusable DataFrame operators (lookups, prefix joins, ranking,
  sessions, quality counters, upserts, quarantine)
* ``plans``     - the jobs themselves, one module per data domain
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

from quarry.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
