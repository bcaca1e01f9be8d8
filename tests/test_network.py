import numpy as np
import pytest

from barcast.models import network as nets
from barcast.plans.jobs import DIRECTION_JOB, JOBS, PULLBACK_JOB, RETURN_JOB
from tests.plain_network import reference_loss, reference_output

parametrize_jobs = pytest.mark.parametrize("job", JOBS, ids=lambda job: job.version)


def samples(job, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate random samples with labels derived from the first feature's mean over the window."""
    x = np.random.default_rng(seed).normal(size=(count, job.steps, len(job.features)))
    signal = x[:, :, 0].mean(axis=1) * job.steps**0.5
    return x, (signal > 0) * 1.0 if job.network.is_classifier else signal


def train(job, seeds, datasets, **overrides) -> np.ndarray:
    network = job.network._replace(**overrides)
    rngs = [np.random.default_rng(seed) for seed in seeds]
    weights = np.array(
        [nets.init_weights(network, len(job.features), rng) for rng in rngs], "float32"
    )
    return nets.train(network, weights, datasets, rngs)[:, -1].astype(float)


def test_weight_counts():
    jobs = (RETURN_JOB, RETURN_JOB.without_market(), DIRECTION_JOB, PULLBACK_JOB)
    assert [job.weight_count for job in jobs] == [21057, 20033, 1745, 4769]


def test_initial_weights():
    weights = nets.init_weights(PULLBACK_JOB.network, 4, np.random.default_rng(0))
    input_kernel, recurrent_kernel, bias, output_kernel, _ = np.split(
        weights, np.cumsum([512, 4096, 128, 32])
    )
    recurrent_matrix = recurrent_kernel.reshape(32, 128)
    np.testing.assert_allclose(
        recurrent_matrix @ recurrent_matrix.T, np.eye(32), atol=1e-12
    )
    assert bias.tolist() == [0] * 32 + [1] * 32 + [0] * 64
    assert 0.9 < abs(input_kernel).max() / (6 / 132) ** 0.5 <= 1
    assert 0.8 < abs(output_kernel).max() / (6 / 33) ** 0.5 <= 1
    assert weights[-1] == 0


@parametrize_jobs
def test_batched_outputs_and_losses_match_reference_network(job):
    x, y = samples(job, 35)
    weights = np.random.default_rng(1).normal(0, 0.2, (2, job.weight_count))
    outputs = [
        [reference_output(job.network, member, window) for window in x]
        for member in weights
    ]
    losses = [reference_loss(job.network, member, x, y) for member in weights]
    np.testing.assert_allclose(
        nets.predict(job.network, weights, x), outputs, atol=1e-12
    )
    np.testing.assert_allclose(
        nets.mean_loss(job.network, weights, x, y), losses, atol=1e-12
    )


@parametrize_jobs
def test_training_matches_reference_adam_with_numerical_gradients(job):
    dense_units = 3 if job.network.dense_units else 0
    network = job.network._replace(
        lstm_units=2, dense_units=dense_units, epochs=2, batch_size=3
    )
    x, y = samples(job, 5)
    x = x[:, :4, :2]
    initial_weights = np.random.default_rng(3).normal(0, 0.8, network.weight_count(2))

    expected, m, v = initial_weights.copy(), 0, 0
    for step, batch in enumerate([slice(0, 3), slice(3, 5)] * 2, start=1):
        perturbations = np.eye(len(initial_weights)) * 1e-5
        loss_plus, loss_minus = (
            np.array(
                [
                    reference_loss(network, perturbed, x[batch], y[batch])
                    for perturbed in expected + delta
                ]
            )
            for delta in (perturbations, -perturbations)
        )
        gradient = (loss_plus - loss_minus) / 2e-5
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        sqrt_v_hat = np.sqrt(v / (1 - 0.999**step))
        expected -= network.learning_rate * m / (1 - 0.9**step) / (sqrt_v_hat + 1e-7)

    larger_dataset = (np.tile(x, (3, 1, 1)), np.tile(y, 3))
    history = nets.train(
        network,
        np.array([initial_weights, initial_weights]),
        [larger_dataset, (x, y)],
        [None, None],
    )
    assert (expected != initial_weights).mean() > 0.7
    np.testing.assert_allclose(history[1, -1], expected, atol=1e-8)


@parametrize_jobs
def test_model_generalizes_to_held_out_synthetic_samples(job):
    weights = train(job, [0], [samples(job, 320)])
    x, y = samples(job, 200, seed=1)
    assert (
        nets.mean_loss(job.network, weights, x, y)[0]
        < nets.constant_baseline_loss(job.network, y) / 2
    )


@parametrize_jobs
def test_model_depends_only_on_its_own_seed_and_samples(job):
    dataset, (x, y) = samples(job, 41), samples(job, 70, seed=1)
    with np.errstate(all="ignore"):
        weights_with_nan_model = train(
            job, [3, 1], [(x * np.nan, y), dataset], epochs=2
        )
    seed_1_weights, seed_2_weights = train(job, [1, 2], [dataset, dataset], epochs=2)
    assert (seed_1_weights == weights_with_nan_model[1]).all()
    assert (seed_1_weights != seed_2_weights).any()


def test_partial_last_batch_is_not_padded_to_full_size(monkeypatch):
    batch_sizes = []
    original_gradient = nets._ForwardBackwardPass.gradient

    def gradient_spy(net, x, *args):
        batch_sizes.append(x.shape[1])
        return original_gradient(net, x, *args)

    monkeypatch.setattr(nets._ForwardBackwardPass, "gradient", gradient_spy)
    train(RETURN_JOB, [0, 1], [samples(RETURN_JOB, 35)] * 2, epochs=2)
    assert batch_sizes == [32, 8, 32, 8]


def test_partial_batches_give_same_weights_as_fully_padded_batches(monkeypatch):
    network = RETURN_JOB.network._replace(epochs=2)
    datasets = [
        samples(RETURN_JOB, count, seed=count) for count in (1, 32, 40, 41, 55, 65)
    ]
    weights = np.random.default_rng(1).normal(
        0, 0.2, (len(datasets), RETURN_JOB.weight_count)
    )

    def fit() -> np.ndarray:
        return nets.train(
            network,
            weights,
            datasets,
            [np.random.default_rng(seed) for seed in range(len(weights))],
        )

    partial_batch_history = fit()
    monkeypatch.setattr(nets, "BATCH_GRAIN", network.batch_size)
    np.testing.assert_allclose(partial_batch_history, fit(), rtol=0, atol=1e-10)


def test_dropout_changes_trained_weights():
    x, y = samples(PULLBACK_JOB, 40)
    without_dropout, with_dropout = (
        train(PULLBACK_JOB, [1], [(x, y)], epochs=1, dropout=rate)
        for rate in (0.0, 0.2)
    )
    assert (without_dropout != with_dropout).any()


def test_constant_baseline_loss_is_entropy_or_variance():
    assert nets.constant_baseline_loss(
        DIRECTION_JOB.network, np.array([0.0, 1.0])
    ) == pytest.approx(np.log(2))
    assert nets.constant_baseline_loss(DIRECTION_JOB.network, np.ones(3)) == 0
    assert nets.constant_baseline_loss(RETURN_JOB.network, np.array([1.0, 5.0])) == 4
