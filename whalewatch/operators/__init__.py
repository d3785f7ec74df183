"""Operators: entity building, feature primitives and synthesis, encoding,
modelling, evaluation and explanation, each a function over DataFrames."""
