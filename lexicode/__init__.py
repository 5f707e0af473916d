"""lexicode: coding messy registry metadata against controlled vocabularies on Spark.

Free-text organisation, country, city, topic, condition and publisher values
are resolved to canonical ids by exact (optionally case-folded) dictionary
lookups; duplicate sponsor/funder rows are merged, misfiled topics moved to
conditions and compound codes split; and review queues, coverage figures and a
run record report what is left for manual curation.
"""

__version__ = "0.1.0"
