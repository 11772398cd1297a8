"""Secret detection in text using rules and a character-level convolutional neural network."""
