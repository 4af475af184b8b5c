"""Training sets, random-forest fitting, out-of-bag error and scoring."""
