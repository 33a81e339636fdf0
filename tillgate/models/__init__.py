"""Machine learning jobs that train on warehouse data.

Each job trains only on data from before a cutoff date, so its results can be backtested against
later data. Trained models are saved under ``models/`` in the store.
"""
