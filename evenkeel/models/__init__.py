"""Learners that train on distributed tables, and the models that they produce."""
