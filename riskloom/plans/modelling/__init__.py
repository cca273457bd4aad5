"""Training, comparing, saving and applying the risk model.

Every job takes ``settings``. By default, each fold trains for up to 10,000 rounds, with early stopping after 100 rounds
without improvement in validation AUC.
"""
