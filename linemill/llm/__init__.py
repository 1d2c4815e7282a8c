"""Preparing training data for language models at corpus scale.

Each module is one operator over DataFrames; ``queries`` applies them to the
tables of a data folder.
"""
