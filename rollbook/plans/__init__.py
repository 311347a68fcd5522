"""Jobs and reports. A report is a function that takes ``(spark, source)`` and returns a DataFrame.

``source`` is a directory of raw or curated tables; see :mod:`rollbook.school.dataset`.
"""
