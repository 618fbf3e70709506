"""logloom: log analytics and basic machine learning as Spark DataFrame jobs.

The package turns raw broker log records, agent-pushed events, polled task
rows and delimited training text into analytics tables:

* ``sources``   - readers that decode, deduplicate and type raw inputs;
* ``functions`` - column expressions shared by every job (blank tests,
  line classes, tokenisers, number grammars);
* ``operators`` - DataFrame -> DataFrame building blocks (incident
  assembly, counts, vector parsing, K-means, Naive Bayes);
* ``streaming`` - Structured Streaming versions of the jobs, with
  checkpointed state;
* ``sinks``     - document and text writers;
* ``plans``     - named jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
