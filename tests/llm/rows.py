"""Small document tables with the odd rows that every corpus operator must take."""

ODD_TEXTS = [None, "", "   \n\t ", "one", "two words", "Grüße, naïve café — 東京 🙂 ١٢٣ ҐЖ", "a" * 5000, " " * 3000, "x y " * 3000,
             "it's <|endoftext|> here<|endoftext|>", "tab\tand\r\nline sep nbsp", "²³½ ª º 1st 2nd", "don't we'll I'D"]


def documents(spark, texts, extra="n_tokens"):
    """doc_id, text and a column whose name some operator also uses for its own result."""
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], f"doc_id long, text string, {extra} string")
