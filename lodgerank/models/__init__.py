"""Fitted models: boosted trees and their feature attributions, the scaler and the nearest-neighbour model."""
