"""Train, cross-validate and explain binary classifiers with MLlib.

Rows stay on the executors. Only fitted parameters are collected, and their size is bounded.
"""
