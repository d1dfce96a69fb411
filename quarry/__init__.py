"""quarry: batch and streaming analytics jobs on Spark DataFrames.

Five workloads are covered: a code-hosting activity log, a retail shop, a
question-and-answer forum, a stream of trade orders and a labelled table for
binary classification.  Every job is a plain function that builds a Spark plan;
Catalyst and adaptive execution choose the physical strategy.
"""

__version__ = "0.1.0"
