"""Encode records as numeric feature vectors.

A ``Recipe`` defines the preprocessing steps. Fitting it on training data returns an ``Encoding``: a small,
serializable set of fitted parameters that can be applied to any DataFrame as a simple projection.
"""
