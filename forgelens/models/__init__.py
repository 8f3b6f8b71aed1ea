"""Jobs that train models on a community's historical data.

Each job saves its model to ``output``. Jobs that make predictions use the saved model and record
metrics on held-out data, both in the log and in the store's notes
under ``quality``.
"""
