"""The nine studies. Each module is a standalone job, and ``run_all`` runs them together::

python -m tallyreel.studies.top_rated --ratings ratings.csv
python -m tallyreel.studies.run_all --ratings ratings.csv --movies movies.csv --output results
"""
