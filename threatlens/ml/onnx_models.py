"""Adapters for transformer models exported to ONNX.

A model directory contains ``model.onnx`` and ``tokenizer.json`` and must be available on every
executor, for example via ``spark-submit --archives``. The ``onnxruntime`` and ``tokenizers``
packages are only required where these classes are instantiated.
"""

import os
from collections.abc import Sequence

import numpy as np


class _OnnxModel:
    def __init__(self, model_dir: str):
        import onnxruntime
        import tokenizers

        options = onnxruntime.SessionOptions()
        # Spark sets this variable to the number of cores allocated to each task.
        options.intra_op_num_threads = int(os.environ.get("OMP_NUM_THREADS", "1"))
        preferred = (
            "CUDAExecutionProvider",
            "CoreMLExecutionProvider",
            "CPUExecutionProvider",
        )
        providers = [
            name for name in preferred if name in onnxruntime.get_available_providers()
        ]
        self._network = onnxruntime.InferenceSession(
            f"{model_dir}/model.onnx", options, providers
        )
        self._tokenizer = tokenizers.Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        self._pad_id = (self._tokenizer.padding or {}).get("pad_id", 0)
        self._tokenizer.no_padding()

    def _run(
        self, input_ids: Sequence[list[int]], type_ids: Sequence[list[int]]
    ) -> np.ndarray:
        """Run inference and return the first output, mean-pooling it if it is per token."""
        inputs = {
            "input_ids": _padded(input_ids, self._pad_id),
            "attention_mask": _padded([[1] * len(row) for row in input_ids], 0),
            "token_type_ids": _padded(type_ids, 0),
        }
        input_feed = {
            node.name: inputs[node.name] for node in self._network.get_inputs()
        }
        output = self._network.run(None, input_feed)[0]
        if output.ndim == 2:
            return output
        mask = inputs["attention_mask"][:, :, None]
        return (output * mask).sum(axis=1) / np.maximum(mask.sum(axis=1), 1)


class OnnxEncoder(_OnnxModel):
    """An encoder, with or without a classification head."""

    def windows(self, text: str, max_tokens: int) -> list[list[int]]:
        self._tokenizer.enable_truncation(max_tokens)
        encoding = self._tokenizer.encode(text)
        return [window.ids for window in (encoding, *encoding.overflowing)]

    def encode(self, windows: Sequence[list[int]]) -> np.ndarray:
        return self._run(windows, [[0] * len(window) for window in windows])


class OnnxEntailmentModel(_OnnxModel):
    """An NLI model. ``outputs`` holds the indices of its entailment and contradiction logits."""

    def __init__(
        self,
        model_dir: str,
        outputs: tuple[int, int] = (2, 0),
        template: str = "This example is {}.",
    ):
        super().__init__(model_dir)
        self._tokenizer.no_truncation()
        self._outputs = list(outputs)
        self._template = template

    def logits(self, premises: Sequence[str], hypotheses: Sequence[str]) -> np.ndarray:
        pairs = [
            self._tokenizer.encode(premise, self._template.format(hypothesis))
            for premise, hypothesis in zip(premises, hypotheses)
        ]
        output = self._run(
            [pair.ids for pair in pairs], [pair.type_ids for pair in pairs]
        )
        return output[:, self._outputs]


def _padded(rows: Sequence[list[int]], pad_value: int) -> np.ndarray:
    max_length = max(1, *map(len, rows))
    return np.array(
        [row + [pad_value] * (max_length - len(row)) for row in rows], np.int64
    )
