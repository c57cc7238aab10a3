"""Distributed multiclass gradient boosting. MLlib's implementation supports only binary classification.

Features are binned once, and rows are stored in size-bounded blocks on the executors (``table``). In each Spark job
(``passes``), every block computes partial results for the open nodes of all trees being grown (``blocks``), mostly
gradient histograms (``histograms``). A tree's partial results are merged in one task, which selects its splits
(``growth``), and only the splits are collected to the driver. The method follows Friedman (2001), Chen and Guestrin
(2016) and Ke et al. (2017).
"""
