"""Individual report steps exposed as standalone jobs with the default configuration.

Use them to debug unexpected results: each shows the output of a single filter, rule, lookup or aggregation.
"""
