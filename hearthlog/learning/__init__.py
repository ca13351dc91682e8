"""Machine learning models of appliance usage."""
