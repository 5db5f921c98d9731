"""DataFrame -> DataFrame building blocks.

They trigger no Spark action, except where an intermediate result is fixed with
a reliable ``checkpoint()`` so that two later uses see the same rows (global
ranks, the overall check verdict).
"""
