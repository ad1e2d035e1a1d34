"""Fraud-model pipeline: label codes, stratified split, minority neighbours, oversampling, training."""
