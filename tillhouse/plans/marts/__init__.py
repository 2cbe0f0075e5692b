"""The silver and gold layers, and the business report built from them."""
