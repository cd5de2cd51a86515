"""Exact Jaccard self-join on word shingles, using the pigeonhole principle over segments.

Based on Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity
joins" (2015). `segments` implements the partitioning scheme, `index` the distributed index and
`join` the operator.
"""
