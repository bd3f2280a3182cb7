"""Operations of a training-data pipeline: chat formatting, de-duplication,
decontamination, mixing, tokenised output, vector search, toxicity and secrets.

Nothing outside this package imports it.
"""
