"""Polynomial price regression and LSTM forecasting models, with distributed training."""
