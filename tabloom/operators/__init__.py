"""Stateless DataFrame operators: profiling, ranking, joins, splits, nearest neighbours and evaluation."""
