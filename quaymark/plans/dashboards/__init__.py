"""Datasets for the visuals on the three dashboard pages: port manager, cargo and carriers."""
