"""Trainers and model selection.

Trainers take *examples* (see :mod:`halfspace.operators`) and scan them with Spark as many times as
needed. Only weights are sent to the executors, and only sums or counts are returned to the driver.
"""
