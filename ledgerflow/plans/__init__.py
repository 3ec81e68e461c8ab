"""End-to-end jobs: each reads table locations, runs the operators and returns or writes results.

Functions named after a report take ``(spark, tables_dir)``, where ``tables_dir`` holds one
parquet file per table (``tx_messages``, ``chain_transactions``, ``address_labels``), and return
a DataFrame. Functions named ``run_*`` are the deployable jobs that write their outputs.
"""
