"""enrollkit: Spark jobs that follow high-school graduates through college.

The library turns dated clearinghouse enrollment extracts into continuous
enrollment spells, term and degree tables; imports the newest extract into
CRM-shaped spells and reconciles them with the CRM's enrollment records by
ranked rules; builds a persistence panel and cohort reports from the CRM; and
fits admission-odds models for many named slices at once.

Every operator is a function from DataFrames to DataFrames built on Spark's
DataFrame API, so Catalyst plans the work and executors run it.
"""

__version__ = "0.1.0"
