"""Text-corpus preparation: language, quality, duplicates, licences, mixing, search, tokens and chat formatting."""
