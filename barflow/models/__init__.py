"""Random forests that predict whether the next close is higher."""
