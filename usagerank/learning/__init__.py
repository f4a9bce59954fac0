"""Binary classifiers, out-of-fold stacking and model selection.

Learners take DataFrames with columns ``(uid, label, features)``, where ``features`` is an array
of doubles. A ``fold`` column is also required when folds are held out.
"""
