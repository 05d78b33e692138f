"""Dense NumPy reference implementation of the topic model, used to verify the distributed code."""

import numpy as np


def run_em_iterations(x, term_mass, iterations, post_mass=0.0):
    """Run EM on the post-term matrix ``x`` and return the term-topic and post-topic mass."""
    n_terms, k = term_mass.shape
    post_idx, term_idx = np.nonzero(x)
    post_mass = post_mass + np.zeros((len(x), k))
    for _ in range(iterations):
        term_probs = (term_mass + 0.1) / (term_mass.sum(axis=0) + 0.1 * n_terms)
        expected_counts = (post_mass[post_idx] + 50 / k) * term_probs[term_idx]
        expected_counts *= (x[post_idx, term_idx] / expected_counts.sum(axis=1))[
            :, None
        ]
        post_mass = np.zeros_like(post_mass)
        term_mass = np.zeros_like(term_mass)
        np.add.at(post_mass, post_idx, expected_counts)
        np.add.at(term_mass, term_idx, expected_counts)
    return term_mass, post_mass


def mixture_gradients(x, term_probs, mixtures):
    """Return the gradient of each post's log posterior with respect to its topic proportions.

    At the maximum, all components of a post's gradient are equal.
    """
    return (x / (mixtures @ term_probs.T)) @ term_probs + 50 / term_probs.shape[
        1
    ] / mixtures
