"""ledgerflow: blockchain transaction analytics on Apache Spark.

Two jobs share one set of DataFrame operators, in batch and in Structured Streaming:

* flow volume: label senders and receivers from an address table and sum the exact value moved
  between each ordered pair of labels in sliding event-time windows;
* large-transaction alerts: flag each transaction above an exact trailing percentile of recent
  history, recomputed on a fixed schedule.

Amounts are wei and routinely exceed 64 bits, so they stay ``DECIMAL(38,0)`` end to end.
"""

__version__ = "0.1.0"
