"""Machine learning jobs.

Supervised jobs use a time-based train/test split. Each publishes a load with the fitted pipeline,
the scores and an evaluation report on the held-out rows. Pass an earlier run's ``output`` as
``model`` to score with its pipeline instead of training a new one.
"""
