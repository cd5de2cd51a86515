"""Models for imputing missing statistics, forecasting and detecting anomalous port calls."""
