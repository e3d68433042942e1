"""Jobs: each reads the landed tables from a folder and returns a result DataFrame.

Every job function takes ``(spark, tables_dir, **parameters)``; parameters have
defaults so ``job(spark, tables_dir)`` runs the standard report.
"""
