"""The named jobs of the trip study.

Every job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns a DataFrame.  Jobs that also publish outputs
(tables, predictions, text reports) write them under the session's shared
folder (see ``tripflow.session``), replacing earlier outputs of the same job.
"""
