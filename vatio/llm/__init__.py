"""Operations on text and vector corpora that prepare training data."""
