"""Operations for preparing language-model training text at scale.

Each module holds one operation on DataFrames; ``queries`` applies them to
the tables of one folder with production parameters.
"""
