"""End-to-end jobs and one ready-made job per report, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the tables as ``{name}.parquet``. Jobs that
write files put them under a fresh folder of the shared checkpoint folder
(see :func:`ledgerflow.session.new_run_dir`) unless given their own paths.
"""
