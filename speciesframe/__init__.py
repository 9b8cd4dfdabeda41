"""speciesframe: species occurrence, climate, region and genome annotation jobs on Spark.

Every job is a composition of DataFrame operations. Remote services of the original
workflow (genome catalog, lineage service, name matcher, occurrence service, file
downloads) are read as snapshot tables, so each step is a join or an aggregate that
Catalyst can plan, prune and push down.
"""

__version__ = "0.1.0"
