"""rategraph: ratings-matrix analytics, graph components and key-value log processing on Spark.

Every operator is a plain function from DataFrames to a DataFrame, built from the
DataFrame API so that Catalyst plans it. The subpackages are:

- ``sources``: typed loads of raw text tables, with quarantines for malformed lines.
- ``functions``: column expressions shared by the operators.
- ``operators``: the data operators (ratings, similarity, tokens, graph, labelings, key-value).
- ``plans``: the jobs, each reading the stored tables from a folder and composing operators.
- ``streaming``: Structured Streaming versions of the key-value store and the component labeling.
"""

__version__ = "0.1.0"
