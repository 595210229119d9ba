"""DataFrame operators for preprocessing, scoring and evaluation.

The operators share two schemas. An *examples* DataFrame has ``features`` (``array<double>``) and
``label`` columns; other columns pass through. A *models* DataFrame has ``model_name`` and ``weights``
(intercept first), and optionally the other fields of :class:`halfspace.model.LinearModel`.
"""
