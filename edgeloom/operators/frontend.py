"""Training-clip preparation, augmentation and the log filterbank front end.

These are per-clip NumPy kernels used inside Arrow-batched Python stages;
Spark spreads the clips over tasks.  The recipes follow public descriptions
of the usual keyword-spotting pipeline, not any particular library's numbers:

* preparation: peak normalisation to 0 dBFS, stationary spectral-gating noise
  reduction (noise level from the quietest frames), trimming at 30 dB below
  the peak, fitting to one second at a seeded offset, and one second of
  silence on the left;
* augmentation: seeded time stretch (0.90-1.10), gain (0.95-1.50 dB) and, with
  probability 0.25, Gaussian noise at 30-60 dB SNR;
* front end: DC notch (0.95), 20 ms Hann windows every 10 ms, 512-point FFT,
  68 triangular mel channels over 125-8000 Hz, per-channel noise smoothing
  (0.025 even, 0.06 odd, at least 3 % of the signal kept), log scale and int8
  quantisation over a 40 dB dynamic range; the last 99 frames are kept.
"""

from __future__ import annotations

import numpy as np

RATE = 16_000
CLIP_SECONDS = 1.0
PAD_SECONDS = 1.0
# Front end settings.
WINDOW = 320
STEP = 160
N_FFT = 512
N_CHANNELS = 68
LOW_HZ, HIGH_HZ = 125.0, 8000.0
NOISE_EVEN, NOISE_ODD, NOISE_FLOOR = 0.025, 0.06, 0.03
DC_NOTCH = 0.95
RANGE_DB = 40.0
N_FRAMES = 99
# Preparation and augmentation settings.
TRIM_DB = 30.0
STRETCH = (0.90, 1.10)
GAIN_DB = (0.95, 1.50)
SNR_DB = (30.0, 60.0)
NOISE_P = 0.25


def to_float(pcm: np.ndarray) -> np.ndarray:
    return np.clip(pcm.astype(np.float64) / 32768.0, -1.0, 1.0)


def peak_normalize(x: np.ndarray) -> np.ndarray:
    peak = np.max(np.abs(x)) if len(x) else 0.0
    return x / peak if peak > 0 else x


def _stft(x: np.ndarray, n_fft: int = 512, hop: int = 128) -> tuple[np.ndarray, int]:
    pad = n_fft // 2
    padded = np.pad(x, (pad, pad + n_fft))
    n = 1 + (len(padded) - n_fft) // hop
    idx = np.arange(n_fft)[None, :] + hop * np.arange(n)[:, None]
    win = np.hanning(n_fft)
    return np.fft.rfft(padded[idx] * win, axis=1), len(x)


def _istft(spec: np.ndarray, length: int, n_fft: int = 512, hop: int = 128) -> np.ndarray:
    win = np.hanning(n_fft)
    frames = np.fft.irfft(spec, n=n_fft, axis=1) * win
    total = n_fft + hop * (len(frames) - 1)
    out = np.zeros(total)
    norm = np.zeros(total)
    for i, frame in enumerate(frames):
        out[i * hop:i * hop + n_fft] += frame
        norm[i * hop:i * hop + n_fft] += win * win
    out /= np.where(norm > 1e-8, norm, 1.0)
    pad = n_fft // 2
    return out[pad:pad + length]


def reduce_noise(x: np.ndarray, margin_db: float = 6.0, quiet_pct: float = 10.0,
                 floor: float = 0.05) -> np.ndarray:
    """Stationary spectral gating.

    The noise level of each frequency is its ``quiet_pct`` percentile over time;
    bins less than ``margin_db`` above it are scaled by ``floor`` (a smoothed
    mask), so steady background drops while tone bursts and speech stay.
    """
    if len(x) == 0:
        return x
    if len(x) < 2 * N_FFT:  # repeated until it is long enough to tell what is steady
        return reduce_noise(np.pad(x, (0, 2 * N_FFT - len(x)), mode="wrap"), margin_db, quiet_pct, floor)[:len(x)]
    spec, length = _stft(x)
    db = 20 * np.log10(np.abs(spec) + 1e-10)
    thresh = np.percentile(db, quiet_pct, axis=0) + margin_db
    mask = (db > thresh[None, :]).astype(np.float64)
    kernel = np.ones(5) / 5
    mask = np.apply_along_axis(lambda m: np.convolve(m, kernel, mode="same"), 0, mask)
    return _istft(spec * (floor + (1 - floor) * mask), length)


def trim_below_peak(x: np.ndarray, top_db: float = TRIM_DB, frame: int = 512,
                    hop: int = 128) -> np.ndarray:
    """Cut leading and trailing frames more than ``top_db`` below the loudest frame."""
    if len(x) < frame:
        return x
    n = 1 + (len(x) - frame) // hop
    idx = np.arange(frame)[None, :] + hop * np.arange(n)[:, None]
    rms = np.sqrt(np.mean(x[idx] ** 2, axis=1))
    db = 20 * np.log10(rms + 1e-10)
    keep = np.flatnonzero(db > db.max() - top_db)
    if len(keep) == 0:
        return x[:0]
    return x[keep[0] * hop:min(len(x), keep[-1] * hop + frame)]


def fit_length(x: np.ndarray, n: int, offset: float) -> np.ndarray:
    """Crop or pad to ``n`` samples; ``offset`` in [0, 1) places the cut or the clip."""
    if len(x) >= n:
        start = int(offset * (len(x) - n))
        return x[start:start + n]
    out = np.zeros(n)
    start = int(offset * (n - len(x)))
    out[start:start + len(x)] = x
    return out


def prepare_waveform(pcm: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Peak-normalised, denoised, trimmed 1 s clip, left-padded with 1 s of silence."""
    x = reduce_noise(peak_normalize(to_float(pcm)))
    x = fit_length(trim_below_peak(x), int(RATE * CLIP_SECONDS), rng.uniform(0, 1))
    return np.concatenate([np.zeros(int(RATE * PAD_SECONDS)), x])


def time_stretch(x: np.ndarray, rate: float, frame: int = 512, hop: int = 128) -> np.ndarray:
    """Overlap-add time stretch by ``rate`` (>1 faster), keeping pitch, length restored."""
    if len(x) < frame or rate == 1.0:
        return x
    win = np.hanning(frame)
    n_out = int(len(x) / rate)
    out = np.zeros(n_out + frame)
    norm = np.zeros(n_out + frame)
    for pos in range(0, n_out, hop):
        src = int(pos * rate)
        if src + frame > len(x):
            break
        out[pos:pos + frame] += x[src:src + frame] * win
        norm[pos:pos + frame] += win
    out = out[:n_out] / np.where(norm[:n_out] > 1e-8, norm[:n_out], 1.0)
    return fit_length(out, len(x), 0.5)


def augment(x: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, dict]:
    """Seeded stretch, gain and optional Gaussian noise; returns the clip and its draws."""
    rate = rng.uniform(*STRETCH)
    gain_db = rng.uniform(*GAIN_DB)
    noisy = rng.uniform() < NOISE_P
    snr_db = rng.uniform(*SNR_DB)
    y = time_stretch(x, rate) * 10 ** (gain_db / 20)
    if noisy:
        rms = np.sqrt(np.mean(y ** 2)) if len(y) else 0.0
        y = y + rng.normal(0.0, rms / 10 ** (snr_db / 20), len(y))
    return np.clip(y, -1.0, 1.0), {"stretch": rate, "gain_db": gain_db,
                                   "snr_db": snr_db if noisy else None}


def _mel(f):
    return 1127.0 * np.log1p(np.asarray(f) / 700.0)


def mel_filterbank(n_channels: int = N_CHANNELS, n_fft: int = N_FFT, rate: int = RATE,
                   low: float = LOW_HZ, high: float = HIGH_HZ) -> np.ndarray:
    """Triangular filters on the mel scale, shape (n_channels, n_fft//2 + 1)."""
    edges = np.linspace(_mel(low), _mel(high), n_channels + 2)
    bins = _mel(np.fft.rfftfreq(n_fft, 1.0 / rate))
    bank = np.zeros((n_channels, len(bins)))
    for c in range(n_channels):
        lo, mid, hi = edges[c], edges[c + 1], edges[c + 2]
        up = (bins - lo) / (mid - lo)
        down = (hi - bins) / (hi - mid)
        bank[c] = np.clip(np.minimum(up, down), 0.0, None)
    return bank


_BANK = mel_filterbank()
# The DC notch y[n] = x[n] - x[n-1] + 0.95 y[n-1] as an FIR filter; 0.95**512 is below 1e-11.
_NOTCH = np.concatenate([[1.0], -(1 - DC_NOTCH) * DC_NOTCH ** np.arange(511)])


def filterbank_energies(x: np.ndarray) -> np.ndarray:
    """Noise-reduced log mel energies, shape (frames, 68), float."""
    if len(x) < WINDOW:
        x = np.pad(x, (0, WINDOW - len(x)))
    y = np.convolve(x, _NOTCH)[:len(x)]
    n = 1 + (len(y) - WINDOW) // STEP
    idx = np.arange(WINDOW)[None, :] + STEP * np.arange(n)[:, None]
    spec = np.abs(np.fft.rfft(y[idx] * np.hanning(WINDOW), n=N_FFT, axis=1)) ** 2
    energy = spec @ _BANK.T
    smooth = np.where(np.arange(N_CHANNELS) % 2 == 0, NOISE_EVEN, NOISE_ODD)
    noise = energy[0].copy()
    out = np.empty_like(energy)
    for i, e in enumerate(energy):
        noise = noise + smooth * (e - noise)
        out[i] = np.maximum(e - noise, NOISE_FLOOR * e)
    return np.log(out * 32768.0 ** 2 + 1.0)


def quantize(logs: np.ndarray, range_db: float = RANGE_DB) -> np.ndarray:
    """Map the top ``range_db`` decibels of a spectrogram onto int8."""
    db = logs * (10.0 / np.log(10.0))
    top = max(db.max() if db.size else 0.0, range_db)
    scaled = (np.clip(db, top - range_db, top) - (top - range_db)) / range_db
    return np.round(scaled * 255.0 - 128.0).astype(np.int8)


def spectrogram(x: np.ndarray, n_frames: int = N_FRAMES) -> np.ndarray:
    """int8 log filterbank spectrogram of the last ``n_frames`` frames, shape (n_frames, 68)."""
    spec = quantize(filterbank_energies(x))
    if len(spec) < n_frames:
        spec = np.concatenate([np.full((n_frames - len(spec), N_CHANNELS), -128, np.int8), spec])
    return spec[-n_frames:]
