"""DataFrame-to-DataFrame operators over tick series.

Every tick operator takes optional series-key columns ``by``: empty for the
single stored series, ``["exchange_id"]`` for per-venue ticks. Ticks are
ordered by ``(timestamp, id)`` wherever order matters, so equal timestamps are
decided by id and results are deterministic.
"""
