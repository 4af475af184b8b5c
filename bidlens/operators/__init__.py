"""Distributed operators the feature, auction and diagnostic jobs are made of."""
