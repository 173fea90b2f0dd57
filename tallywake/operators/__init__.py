"""DataFrame operators that return exact results and keep tasks balanced under heavy key skew."""
