"""Operators: functions from DataFrames to a DataFrame.

``current`` (newest row per key), ``dimensions`` and ``benchmarks`` (star
dimensions and regional market benchmarks), ``analyses`` (pay gaps,
succession risk, vacancy demand, skills held), ``text`` and ``skills``
(TF-IDF skill profiles and skills gaps), ``measures`` (dashboard measures),
``quality`` and ``validation`` (rule checks and quarantines), ``postings``
and ``roster`` (row derivations and market reports), ``merge`` (upserts)
and ``predict`` (occupation codes for postings without one).
"""
