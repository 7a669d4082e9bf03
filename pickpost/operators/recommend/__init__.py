"""The item correlation recommender, its variants, and reports on ratings and recommendations."""
