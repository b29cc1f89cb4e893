"""Machine learning models. Predictive models are trained on data up to a cutoff and evaluated on data after it."""
