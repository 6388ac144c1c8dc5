"""The public-pension data model: datasets, their bronze tables, gold table specs and reports."""
