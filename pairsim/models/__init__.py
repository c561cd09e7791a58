"""Scorers and the distributed trainers that fit them by minimising absolute error."""
